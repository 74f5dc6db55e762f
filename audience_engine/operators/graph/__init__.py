"""Graph algorithms over edge DataFrames: components, hop search, label propagation,
local statistics and Louvain communities."""
