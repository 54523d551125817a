"""Analyses of cost and shelf price changes and their effect on sales."""
