"""k-means, Ward merging of its centroids, and k-modes."""
