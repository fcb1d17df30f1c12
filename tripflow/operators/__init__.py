"""DataFrame transformations.

A ``trips`` argument accepts valid trips from any stage: cleaned, enriched or the trip fact table.
A ``raw_trips`` argument accepts unprocessed source rows with their ``source_file``.

Reports partially aggregate trips before joining, ranking or sorting. This limits skew: a high-volume zone or
hour shuffles one row per task, regardless of its trip count.
"""
