"""Clickstream analytics: page views, sessions and shopping carts."""
