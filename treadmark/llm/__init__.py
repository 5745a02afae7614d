"""Corpus preparation for language-model training: archiving, quality rules,
licence scans, duplicate removal, decontamination, personal data, page text,
tokenisation and training order.

Every operator takes DataFrames and returns a DataFrame; the functions of
``(spark, root)`` beside them apply an operator to a whole table."""
