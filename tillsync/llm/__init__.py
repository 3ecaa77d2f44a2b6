"""Operations on text, page and embedding tables for preparing training data.

One module per operation; ``queries`` applies each of them to a folder of tables.
Nothing else in the library imports this package.
"""
