SELECT * FROM {reviews}
