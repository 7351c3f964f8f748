"""rowkeeper: related tables under integrity rules, on Spark.

The library loads batches of related tables under declared schemas and rules
(required values, lengths, numeric fit, primary keys, unique values, foreign
keys, serial ids, cascading deletes), answers reports over them, backs them up
and restores them, reads and writes plain-text table dumps, and evaluates sum
and product calculator requests stored as rows.  Every job is a DataFrame plan;
nothing collects table rows on the driver.
"""

__all__ = ["spec", "session"]
