"""Readers of labelled exports, payload lists and broken CSV lines."""
