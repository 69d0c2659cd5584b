"""Raw feed readers and the transformations that flatten each feed into records."""
