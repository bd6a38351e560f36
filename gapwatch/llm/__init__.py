"""Text corpus preparation for language model training: filtering, deduplication, mixing, encoding.

Operators take and return DataFrames. Multi-pass operators run eagerly and write intermediate
results to the session's shared directory. Nothing else in gapwatch depends on this
package.
"""
