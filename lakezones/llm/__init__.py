"""Preparation of text, embeddings, web pages and chats for model training.

Each module holds one operator over DataFrames and the job that applies it to
a folder of tables: near-duplicate search by fingerprint and by embedding,
source mixing, licence scans, sharding, token counts, benchmark
decontamination, page text extraction, language identification, chat packing,
token encoding, whitening of embeddings and the tree of shared conversations.
"""
