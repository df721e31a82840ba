from pagesift.cli import main

main()
