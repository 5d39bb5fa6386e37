"""Analyses over the offer history: cleaning, matching, prices, spreads, listings, collection."""
