"""Parse client pod logs and the load tool reports they contain."""
