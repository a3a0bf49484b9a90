"""Operations for preparing training data from web-scale text.

Each module holds one operator on DataFrames; ``queries`` applies each to its whole table.
"""
