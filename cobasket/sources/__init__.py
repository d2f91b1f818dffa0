"""Readers and writers of the rating, basket, itemset and rule formats."""
