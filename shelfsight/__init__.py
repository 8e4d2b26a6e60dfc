"""Book-rating analytics and review classification on Apache Spark."""
