"""Operators that prepare text, web pages, chats and vectors for model training.

Each module holds one operator; ``jobs`` applies them to the tables of a data
folder. Operators take and return DataFrames and keep columns they do not know;
where an input column has the name of a result column (in any letter case), the
result replaces it.
"""
