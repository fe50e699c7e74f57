-- uses: labelled_network_edges
SELECT edge_type, src_id, dst_id, qualifier FROM labelled_network_edges
