"""Preparing text corpora for language-model training: one module per operation.

`queries` applies each operation to the tables `documents`, `embeddings` and
`benchmark` of a folder. Nothing else in the library imports this package.
"""
