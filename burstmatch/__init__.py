"""burstmatch: alarm-burst correlation on Spark.

Network elements raise alarms. This package cleans an alarm log, reduces each
element to the 10-minute buckets in which one of its alarm bursts starts (its
onsets), and finds pairs of elements whose onsets coincide, scored by exact
Jaccard similarity -- across the whole network or within one piece of
equipment. Reports, code timelines, ingestion of raw dumps and streaming
variants are built on the same operators.

Every operator is a ``DataFrame -> DataFrame`` function made of Spark built-in
expressions, so Catalyst plans the whole job and nothing passes through the
driver.
"""

__version__ = "0.1.0"
