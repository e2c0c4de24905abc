"""Composed jobs: the sales star, its checks, profiles, reports and warehouse loads."""
