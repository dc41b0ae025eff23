"""Operators that turn a web crawl into training data for language models.

Each operator takes DataFrames and returns a DataFrame. All follow these conventions:

- Documents have `doc_id` and `text` columns. Null text is treated as empty, and text is read in full.
- IDs may be duplicated or null: rows are identified by ID and content together.
- Added columns overwrite input columns of the same name; all other columns pass through.
- Empty input produces an empty result with the usual schema.
- Intermediate tables go to `spark.checkpoint.dir`, so losing an executor reruns only its own tasks.
"""
