"""Preparation of text corpora, embeddings and urls for language-model training.

Each module holds one operator (DataFrames in, DataFrame out) and the job that
applies it to a stored data folder.
"""
