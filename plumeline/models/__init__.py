"""Models trained on the telemetry.

Models shared by all sensors are fitted with Spark ML. Per-sensor models with few parameters are solved
in closed form from grouped sums, so millions of them can be fitted in a single aggregation.
"""
