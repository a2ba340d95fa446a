"""Reusable table operators: checked broadcasts and lookups, type-2 history,
upserts and undo, table changes, data-quality rules, XML field extraction,
synthetic tables and fan-out."""
