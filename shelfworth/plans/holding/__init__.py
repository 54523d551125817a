"""The holding table: each item's daily position and its holding gain or loss from cost changes."""
