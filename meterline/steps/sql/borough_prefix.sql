SELECT pu_location, do_location, drop_off_neighborhood, pick_up_neighborhood
FROM featured WHERE source = 'every stored'
