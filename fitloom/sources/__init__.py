"""Readers for text files, typed tables and stored models, with quarantining of invalid lines."""
