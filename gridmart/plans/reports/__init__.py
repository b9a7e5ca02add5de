"""Reports on consumption, losses, incidents and customers."""
