"""ML on the lake: prediction, tariff fitting, topic models, geo analysis and entity resolution."""
