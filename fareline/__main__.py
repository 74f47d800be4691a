from fareline.cli import main

main()
