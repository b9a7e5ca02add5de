"""Jobs that build and extend the location dimension and audit its keys."""
