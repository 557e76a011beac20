"""Building blocks: flatten, dedupe, order-side tables, audited joins, audit logs, quality checks."""
