"""tripmart: a Spark trip-record warehouse.

Lands monthly trip files, conforms their differing layouts into one
standardized table, and builds a star schema (silver trips, date, time,
location, payment, rate and service dimensions, a trip fact table and per-trip
metrics) with DataFrame functions and partitioned, repeatable writes.
"""
