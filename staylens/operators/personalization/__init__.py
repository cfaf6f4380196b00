"""Personalisation from user history: context features, affinities, recommendations and tailored hotel content."""
