"""DataFrame -> DataFrame operators over the rental star schema."""
