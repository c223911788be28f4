"""Refresh county indicators, profiles and risk tiers only when a feed's content has changed."""
