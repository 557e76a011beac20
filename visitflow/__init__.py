"""visitflow: web-shop clickstream and order analytics on Spark.

Flattens nested visits into an event table, derives order and item tables from the order-side
text export, joins the two sides with an audit trail, validates and exports the results, and
reports on conversion, attribution, funnels and products. Every job is a DataFrame plan that
Spark distributes; see the README for the list.
"""

__version__ = "0.1.0"
