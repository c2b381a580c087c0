"""Default parameters of the named jobs, taken from the follower-graph data model."""

# Ids carry their sign-up millisecond since 2015-01-01 in the bits above 22, so
# this limit keeps the accounts created before 2018-01-01.
MAX_ID_2018 = 397177100697600000

# The three busiest accounts of the graph (all created in 2015).
H0 = 8808010906333184
H1 = 9348271961010177
H2 = 16499435089424386

# k-means defaults: clusters, score tolerance and round limit.
KMEANS_K = 4
KMEANS_TOL = 7
KMEANS_MAX_ITER = 11
