"""Text corpus preparation for LLM training: filtering, deduplication, redaction, mixing and archives.

Operators read only the columns listed in their docstrings, so extra columns never cause name collisions. Reporting
operators return a narrow table keyed by ``doc_id``; those that filter or rewrite documents preserve the input columns.
"""
