"""portlake: port traffic statistics on Apache Spark.

Yearly berthing and cargo archives land as ZIP files; this package turns them
into a text lake, cleans and types them into fact tables, checks keys and
references, and reports monthly berthing and cargo figures.  Every step is a
DataFrame transformation, so Catalyst and adaptive execution plan the work.

Sub-packages:

* ``functions`` - Column -> Column rules for reading the raw text.
* ``sources``   - landing archives, the text lake, JDBC and CSV sinks.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - complete jobs that read the port tables from a folder.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.3.0"
