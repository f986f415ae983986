SELECT * EXCLUDE (route) FROM {{routed_feed}} WHERE route = 'valid'
