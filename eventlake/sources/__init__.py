"""Where events and listings come from."""
