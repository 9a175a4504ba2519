"""basketcast: next-purchase analytics for e-commerce data, written as Spark jobs.

The library turns a purchase star schema and a click-event log into a purchase
history, point-in-time customer features, next-category and product predictions,
campaign segments and their evaluation.  Every job is a DataFrame plan that
Catalyst optimises; nothing passes whole through the Spark driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "modeling", "sinks"]
