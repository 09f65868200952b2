"""shelfwise: Spark jobs for a book-review catalogue.

The package turns the raw stores of a book-review site (reviews, catalogue
metadata, scraped details, stored product pages and the web server's request
log) into analytics: tf-idf keywords of each book's pooled reviews, the
correlation of price with review length, catalogue search and maintenance,
log reports and streaming ingestion.

Layout:

* ``functions`` - column expressions (tokenizers, parsers, normalizers);
* ``sources``   - readers and writers (parquet tables, delimited parts, JSON
  documents, JDBC tables);
* ``operators`` - lazy DataFrame -> DataFrame transformations;
* ``plans``     - whole jobs over a folder of tables, one function per query;
* ``streaming`` - Structured Streaming jobs over the append-only inputs.

Operators never create a session, collect table data or print; the caller
owns the session and the action.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
