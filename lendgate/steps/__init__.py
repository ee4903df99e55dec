"""Individual campaign steps, each exposed as a DataFrame.

The jobs combine these steps and persist only the final results. These views expose intermediate
results for auditing a decision or a price. They use the same operators as the jobs, and Spark
prunes anything a view does not select.
"""
