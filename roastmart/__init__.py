"""roastmart: a Spark-native retail data mart for a coffee-shop chain.

Raw point-of-sale receipts, bakery stock counts and monthly outlet goals are
loaded into a date-partitioned clean zone, conformed into a star schema of
five dimensions and three facts, and summarised into sales, customer and
employee reports.  Every step is a lazy DataFrame function built from Spark
built-ins.
"""
