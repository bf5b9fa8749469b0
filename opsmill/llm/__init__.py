"""Text operators for training-data pipelines: filters, tokenisers, packing and near-duplicates.

Every operator takes a DataFrame and names its input columns; other columns are
ignored, so their names cannot clash with the output's.
"""
