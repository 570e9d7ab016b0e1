"""Prepare a text corpus for language-model training: extract, filter, deduplicate, mix and pack.

This package uses the library's generic operators; no other part of the library depends on it.
"""
