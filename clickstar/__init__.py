"""clickstar: a Spark warehouse for an online shop's clickstream.

It loads and cleans raw event logs, models them as a star schema (five
dimensions and a sales fact), audits keys and data quality, and answers the
shop's questions about revenue, products, months, repeat buying, returns,
customer segments and conversion funnels.  Every job is a composition of
DataFrame operators that Spark plans and distributes; nothing passes whole
through the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
