"""pixelrail: Spark jobs that turn scraped search pages, URL lists and labelled
image folders into labelled vector tables, and train and score models on them
by parameter averaging across partitions.

Sub-packages:

- ``functions``  column expressions (term rule, URL rules, hashes, vectors)
- ``sources``    table and text readers and writers
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      end-to-end jobs that read a folder of tables
- ``streaming``  Structured Streaming versions of the incremental jobs
- ``training``   data-parallel training with parameter averaging
"""

__version__ = "0.1.0"
