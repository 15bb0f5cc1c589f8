"""Chart rendering: Spark computes the shape layout, and tasks render and save the images."""
