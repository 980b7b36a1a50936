"""shoplake: a PySpark warehouse for e-commerce app logs and shop-database change streams.

Raw app messages and database changes land as tables; the library splits, validates and
routes them into typed detail tables, keeps daily-active-device and order-wide tables current
(in batch and in Structured Streaming), and answers the dashboard and keyword-search queries
on top of them. Every job is a DataFrame plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
