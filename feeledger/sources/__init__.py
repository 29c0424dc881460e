"""Inputs: the landed topic, the live broker topic and the database snapshot."""
