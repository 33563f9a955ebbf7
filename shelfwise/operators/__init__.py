"""DataFrame-to-DataFrame operators: baskets, itemset mining, popularity,
the item index, recommendations, data-quality checks and shelf events."""
