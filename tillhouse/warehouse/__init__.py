"""Gold layer: the dimension and fact tables of the star schema."""
