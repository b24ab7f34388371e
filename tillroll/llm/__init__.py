"""Operations for preparing language-model training data on Spark.

Each module holds one operator with its own interface; ``jobs`` applies them
to the tables of a corpus folder (documents, pages, embeddings, benchmark,
labels). Nothing else in the library imports this package.
"""
