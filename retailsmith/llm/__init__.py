"""Training-data operators over a corpus of documents and conversations.

Every operator takes a DataFrame and returns a DataFrame; ``queries`` applies
each one to a folder of stored tables.  Nothing outside this subpackage
imports it.
"""
