"""Reports over Silver and the star schema."""
