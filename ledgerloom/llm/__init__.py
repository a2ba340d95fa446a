"""Operators for preparing language-model training text: exact and near
duplicate search, language and toxicity models, tokenisation, packing, sharding,
licence scans and document scoring.

Nothing else in the package imports this subpackage.
"""
