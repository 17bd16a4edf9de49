"""Input readers, output writers and clients for external services."""
