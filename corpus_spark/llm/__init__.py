"""Operators that prepare text for language-model training, and the jobs that apply them.

Personal data, near duplicates, source mixing, packing, quality, URL rules, languages, vector
search, fingerprints and toxicity. Nothing else in the library imports this package.
"""
