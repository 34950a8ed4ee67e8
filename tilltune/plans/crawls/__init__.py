"""Jobs that parse, validate, load and monitor raw crawler responses."""
