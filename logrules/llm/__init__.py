"""Operations on training documents: language, quality, duplicates, mixing, tokens, archives and search.

Each module holds one operation that works on any DataFrame with the columns it names;
``jobs`` applies them to a folder of tables. Nothing else in the library imports this package.
"""
