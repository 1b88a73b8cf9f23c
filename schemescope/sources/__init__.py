"""Readers for the register, the inbox and staged returns."""
