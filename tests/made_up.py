"""Made-up visits for tests, built from a few fields."""

from visitflow import schemas

START = 1_784_000_000
DAY = 86_400


def hit(at: int, action: str, sku: str, price: int = 10, order: str | None = None) -> dict:
    """A product hit ``at`` seconds into its visit; with an ``order`` id it is a transaction."""
    return {
        "hitNumber": at,
        "time": at * 1000,
        "type": "TRANSACTION" if order else "EVENT",
        "eventInfo": {"eventAction": action},
        "transaction": {"transactionId": order, "transactionRevenue": price},
        "product": [{"productSKU": sku, "productPrice": price}],
    }


def visits(spark, rows):
    """Visits from (visitor, seconds after START, source, hits)."""
    return spark.createDataFrame(
        [
            {
                "fullVisitorId": who,
                "visitId": START + at,
                "visitNumber": 1,
                "visitStartTime": START + at,
                "date": "20260714",
                "trafficSource": {"source": source, "campaign": source},
                "hits": hits,
            }
            for who, at, source, hits in rows
        ],
        schemas.SESSIONS,
    )
