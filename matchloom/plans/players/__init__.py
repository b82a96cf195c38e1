"""Player analytics over time: profiles, recent form, ratings, teammates and collection planning."""
