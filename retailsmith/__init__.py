"""retailsmith: a Spark-native retail lakehouse.

Turns dirty operational feeds (customers, products, orders, order lines,
payments, support tickets, app click events and landing CSV files) into
cleaned silver tables, a star schema with a type-2 customer history, data
quality reports and dashboard measures.  Everything is expressed with the
DataFrame API so Catalyst and adaptive execution choose the physical plan.
"""

__version__ = "0.1.0"
