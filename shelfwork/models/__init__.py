"""Models trained on store data: prices, scores, demand, recommendations and entity resolution."""
