SELECT review_id, tokens FROM content
